"""Ordinary words of English, German, French and Spanish, roughly the commonest first."""

from __future__ import annotations

COMMON_WORDS = tuple("""
the and for something nicht les para that this you anything der pas del not are with everything die pour los can use
from nothing ist des que return version file somebody werden dans puede will perl which everyone für est con object
class may tomorrow von fichier una code all used yesterday impossible fichero but value any birthday und une por
when have string afternoon sie par las module function name breakfast mit non error see was your ingredient wird
avec archivo other license number ingredients das être está one list method chocolate kann erreur nombre like
example only sandwich auf nom sección should has line restaurant oder section como true argument type delicious beim
sur sin must its returns beautiful konnte invalide valor set also same wonderful den peut tipo than character data
important ein afficher pudo using called work different fehler inválido given such default difficult eine fichiers
ser more test under interesting keine valeur entrada arguments these there understand datei falló each first then
remember als sont registro expression some forgotten kein ligne número exception instance into forget wurde échec
este attribute what where children wenn utiliser opción values new none daughter nur défaut línea call distribution
source grandmother schlüssel sortie salida objects program grandfather zum debe does self they girlfriend aus
répertoire git current following been boyfriend dem comme opciones sequence library specified mountain anzeigen
taille clave make copy methods mountains ungültige registre tiene form subroutine statement butterfly nach doit
tamaño names text either elephant versión python document files crocodile sind options modo defined instead format
strawberry fehlgeschlagen datos after reference two blueberry dateien cette directorio case command note pineapple
bei liste hay variable optional package vegetables option été muestra message false hospital gefunden données
símbolo time found most university ungültiger symbole esta means get without president angegeben plus código
otherwise how read government einen reubicación block context terms minister ausgeben paquet usar want just bytes
parliament optionen lors objeto software before integer newspaper sein sans lista characters syntax returned
magazine lesen trop formato regular except pattern television verwendet vous mostrar run regex simple telephone
unterstützt qui información available functions output computer wert crear need tests modules keyboard hat mode
archivos key result because internet alle commande leer find directory encoding facebook diese vers índice classes
versions instagram verwenden clef estado free whether them christmas wie réadressage más doesn way while halloween
verzeichnis bits ficheros being sub hash thanksgiving durch créer operando types pod marked september republik
inconnu paquete would tried language november soll utilisé usuario internal single both december einer mais
instrucción always dictionary point february aber système válido unicode open out saturday können charge desconocido
public cannot named wednesday muss méridional fuera decimal created system thursday zeile symboles pero operation
provided vacation zur jour sólo empty their lines holidays einem lecture cuando special tuple write adventure
zeichen aucun indica operator warning locale treasure benutzen septentrional usa part attributes support football
eines dirección raised copyright change basketball bitte langues fallo raise strings above volleyball schreiben
après aviso about contains within swimming depuis admite those even here champion dieser indique inválida between
information championship setzen champ trabajo parameter foo standard together république sistema added passed keys
relationship ohne attendu orden required order were friendship supprimer válida check print end happiness entfernen
groupe existe since int general marriage paket langue pueden possible create add business diesen aucune argumento
user through address management existiert fin demasiado input path original marketing zapotekisch hors esperaba
currently right details customer enthält octets solo itself variables start customers novads caractère grupo last
too import employee passwort lignes república uses don filename employees aufruf lire son another field
corresponding department gebärdensprache utilisation desplazamiento could include allowed community bereits
attention imagen namespace next base neighbour falls noms límite future executed server neighbor anzahl générer
etiqueta covered valid filehandle apartment interne símbolos mapping implementation try furniture änderungen branche
abrir supported numbers least building erwartet tous nombres item match written kitchen gesetzt signes expresión
script array made bathroom ausgabe numéro rama parameters spec directly confidential zeilen occidental necesita
works build equivalent classified ungültiges cadena however containing keyword recovery entfernt valable items
rights access löschen actual scope already length möglich inconnue desde control parser stream expired befehl
obtener handle else definition unknown ändern oriental sobre modified maketext useful undisclosed haben memoria
specification event closed redacted erlaubt ignoré cada missing size writing revealed benutzer mémoire requiere
frame http many whispered dieses liens carácter changed examples process protected sprachen défini todos probably
based failed encrypted fehlt définir ruta left local present placeholder ausführen caractères problem args sections
mysterious dies entrée hacer had via distribute society index avant tiempo zero raises operations history oblast
table mensaje range errors notice science außerhalb chaîne árbol documentation binary unless philosophy vom manquant
instrucciones feature multiple including psychology noch instruction configuración below modify invalid mathematics
erstellen certificat falta def socket defaults geography daten incorrect paquetes now actually thread literature
auch opérande uso digits interface implement education ignoriert seulement lugar indicates sequences buffer
knowledge erzeugen veuillez escribir count over common experience fest chaque entre meant numeric comparison
discovery legt référence antes scalar literal instances naga chemin establece negative once copies geburtstag
warnung travail certificado usually provides mean schokolade sich serveur cero group implemented cases vergessen
namen déjà rango isn second representation geheimnis benötigt valide firma things global considered sicherheit gibt
lien dentro points legal equal weihnachten argumente signature contiene suite str deprecated erforderlich pakete
vide servidor well rules never unbekannt typ encontrar state own long freundschaft vor contrôle líneas did running
familie statt image ningún results elements directories anniversaire dass limite caracteres encode rather attempt
chocolat wurden contient establecer really entry conditions bonheur über zapotèque enlace know bracket three mehr
defecto construct references meaning oublier südliches processus campo calls bar assignment secrets unbekannter mot
elemento exceptions automatically pass requis objekt objet objetos position experimental whose cumpleanos neue
commune nuevo events apply described felicidad ketschua paquets genera clause structure normal informationen
configuration programa similar traceback look olvidado folgenden contenu espacio requires place indicating requerido
zwischen affiche descarta contributor particular execution navidad geben informations cambios removed operand
install zahl aux texto property until might gruppe utilisez interno languages behavior inside müssen texte utiliza
expected matching specify hinzufügen valeurs contraseña generic header switch geändert même tabla say trying
nördliches longueur posible contain define put bis passe longitud target expressions allows öffnen décalage final
descriptor provide modus supporté favor leading still symbol geöffnet utilise valores regexp less certain ungültig
mixtèque argumentos executable calling our fenster échoué referencia subclass additional constructor bereichs dépôt
repositorio stack lists done größe mise grande level exist request keinen registres cambiar bound operators loop
mixtek avertissement contenido reading explicitly falsche fusion nueva compiled flag net speicher central
arquitectura iterable appropriate very cible claves shows identifier outside unbekannte instructions después convert
lexicon supports san adresse registros likely normally needed werte incorrecte ventana arg byte didn beenden fenêtre
desconocida member listed notation status création words extension larger ancien estándar date harness interpreter
geschrieben ejecutar integers got matches anderen suppression permite constant map statements pfad niveau función
old produce modifications clé nivel various intended underlying alt utilisateur teclas remove occurs longer
aktuellen lieu documento dict subject reserved gelesen mismo warranty interpreted boolean composant órdenes sure
give positive signatur trouvé menos patent space previous tag mauvais encontró full take verfügbar toutes shell etc
supplied indicated ajouter directiva setting every title benutzt arabe deben installed routine gültigen ausente
discovered mailbox effect angegebenen deux lectura makes ignored omitted installiert nouveau dos commands beginning
sense erzeugt authentification coma encodings distributed protocol breite fonction prefix evaluated prints enthalten
commandes fragmento exit abstract large vorhanden fuente parentheses messages sets eingabe peuvent cabecera float
formatting perhaps sollen tras reason prove opened proceso word compress assigned mehrere objets especificado side
exactly complex erstellt equivocado override whole later merge cache vacío better compressed cause während trouver
finally during accept ausdruck programme inmediato element testing breakpoint null directive vez archive port tools
zertifikat espace color search specifies contents finden grand esto alias modifier parsing inhalt moins
predeterminado making escape warnings objekte premier crea changes followed contained pris disponible continue
execute usage feld destino generally entries diesem faire borrar tell network illegal darf anglais están back allow
require östliches syntaxe undefined sign stop nahuatl activer objetivo digit close complete dateinamen votre ninguna
necessary existing iterator vorgabe doivent cuenta environment times whitespace especificar english notices
immediately angezeigt connexion remoto fixed help application angeben encontrado unpack description avoid
zeichenkette identique fusión delete runtime starting neuen soit simbólico typically generate included arabisch
créole constante takes doing release groß répertoires inesperado licensed permission refers auflisten prise marca
callable though handler zeit plusieurs componente arbitrary programs fields länge segmento memory sort strict ende
virgule secciones zip terminated much westliches largeur fecha random main maximum aktiviert quechua máximo off
aliases needs erhalten état entradas around content permitted eintrag recherche aplicación who people englisch
paramètre mal annotation kind fois posición known compare invariant pila separate combined condition aktualisieren
retour han real debugger according autre temporal nested attempted überschreiben uniquement especifica parse appear
against datenbank spécifié directorios wrong yet foundation gelöscht utilisée barra prototype gzip trailing zéro
replace manager lookup anwendung mettre bit fail ones author angegebene barre usando year day patterns patch sera
todas matched failure conversion chin ont forma related flags dumper übersprungen eliminar yield annotations
generated anwenden destination contexto often follow ignore zeigt contexte actualizar formats newline initial pile
flotante connection addition lexical archiv requise parche users display licenses referenz ejecución convey node
turn beendet supportée estar exponent generator compile neu élément hijo properties sometimes fails versuchen
ejecuta indicate along anonymous legitimierung touche ayuda closing verbatim modification verknüpfung couleur
aplicar systems helper symbolische région mientras queue compression depending viele attendue primer specific
literals raw lokale múltiples received pack imported aktion anchura defines declared represent saint paramètres
analizar possibly simply bad hilfe reconnu empleo goto resulting slice ignorieren fils reconocido precision spaces
earlier erfordert désactiver operandos consider epoch debugging zurück entrées solamente mutable pair converted
erlauben corrompu siguientes having separator includes repository tecla delimiter page unix dateiname hace square
brackets applies zusammen spécifier coincide treated break handling lang signal devuelve location temporary
operating verbindung mauvaise ilegal fatal send difference aktuelle îles biblioteca produces timeout standardeingabe
autenticarse preserve enum anwendungen vérification errores machine offset link ihre ignorée página shall texts
extended innerhalb manquante operación refer creating members malaiisch nécessaire pantalla declaration custom clear
standardausgabe gauche icono invoked further width befehle ignorer búsqueda third misc thus copie said thing gives
einträge correspondance sea step purposes hexadecimal ihr seule parámetro core few overflow holen débogage parte
pragma chinese follows referenzen atributo purpose going root laden définition utilice holder couldn month
leerzeichen symbolique emplea body positional blocks deaktiviert seguridad parsed installation alpha aktivieren
depuración stuff globals determine verschieben botón recent think basic register changer escritura wrapped due
printed folgen touches widget show bug tar muster obtenir desbordamiento determined derived siehe distribución
explicit caller others inattendue comando collection unlike able aktualisiert début inicio yields happen therefore
kommando modèle acceso ambiguous cover compiler mixtec temporaire esperado representing keep good dogon vérifier
superior wrote host definitions starten traitement área creates tuples descriptors diff depends individual rest
notwendig nouvelle sintaxis correctly won ways speichern plage punto gettext initialize derivative dasselbe
sélectionner igual tool maybe exists jeder utilisant cambia evaluate handled async gültige lorsque estilo binding
store overridden sollte pouvez cualquier flow replaced greater führen devrait soportado top formatter relative
konfiguration distant cargar looks encoded combination bereich indiquer utilizar private underscore represents zwei
cours activar absolute decorator entire wechseln débordement permitir paragraph enabled whatever hinweis
bibliothèque llamada limit threads backslash maximale malais definir published subroutines internals haut también
project eval trace links alors acción comma taken although programm requiert activa specifications tree phrase immer
temps cambio subclasses shown akzeptiert définie resolver platform runs suitable rückgabewert écriture reubicaciones
authors short response immédiate identificador detail obj nor schließen tener correct handles prüfen validation
enlaces several recommended scripts liegt car sido metaclass copying problems interner bouton proxy choose
permissions transparent angelegt correspond quant angle scopes nichts trouvée desactiva keywords product resources
voreinstellung traiter señal ensure stdout category parsen conflit menú ordinary assuming material fehl selon
permitido documents template outer letzten inattendu cls static mechanism automatisch actuel usado child passing
shared beschreibung fait lenguas unexpected forms enough magische flux incapaz unique working north relocalisation
largo localization assert starts bezirk incorrecto previously operands andere délai bien describes prevent
regardless quelle logiciel uno pairs detected formatted erzwingen extensión parts replacement freedom war double
contra redistribute changing parent sekunden binaire listar fact container inner farbe suivre ninguno translation
floating features multiples firmas yourself recognized quote installieren balise conexión granted lesser stored
möchten supporte segundo proper builtin sample auswählen aussi otro associated wrapper split abgebrochen droite
soporte lineno octal compatibility menu soporta broken built entitled erneut quand hasta platforms applicable
division wirklich debería mappings discussed separated personnel nada happens compute interactive ziel écrire
referencias sent jump restrictions zentrales suivi encabezado resolved minimum adds zhuang étiquette llave become
offer wish suche inesperada artistic malformed callback ebene correspondant cadenas singleton please german devez
lee implements load quoted santa autres añadir giving processing recipients ausgeführt références definido
compilation distributions taking leere graphique entero fix pipe layer verzeichnisse clefs locales prior capture
suppress unbekanntes partir podido extensions occurred site schlug reconnue tal tries tab party kopieren permis
carpeta law undef report komponente tentative imprimir pickle assign identifiers suchen architecture ubicación
reasons dynamic indentation pro dynamique algoritmo loaded especially again temporäre conjunto lock official braces
unter déplacer patrón limitation brace stattdessen segment reconoce constants web guess lokalen exemple región total
attr comparisons außer indiqué espera subsequent exact failing pfade police seleccionado opening keyed come senden
alignement atributos causes registered docstring pendant correcto upon move terminate weitere renvoie fallado copied
why covers veraltet mises direcciones interfaces receive wählen opcode termina mail term noun prozess equivocada far
supposed portable beginnen branchement configurar remaining primary recursion teil bas máquina implicit differ
limited gültiger nord antiguo guaranteed accepted encountered ordner confiance dependencias packages libraries four
tags actuelle cerrar comment completely portion region français medium component seen entweder octet ramificación
yes releases query initialisieren vrai demasiados aren assume typing verknüpfungen permettre config coroutine
evaluation immutable versuch suivants porque precedence unchanged creation festlegen sécurité mover arithmetic
applied resolution karen préfixe agregar remain force dann voir números freed expect properly kongo obsolète
definición decode extra best notes sesión view designed released verwendung flottante pública fit apache doctest
mindestens cela aún hierarchy caused decorators ersten progreso appears declare quotes deaktivieren relatif per
beyond func problème actualmente parenthesis fill info aktualisierungen partie ejecutable treat internally claims
gültig erreurs islas phrases cool demokratische attributs buscar requested latter deutsch selección owner specifying
neither empfangen flujo semantics conditional reset passt corrompue dispositivo skip returning breakpoints jede bloc
disponibles prompt rounding hex neuer style odd pathname parties unterstützte besoin omisión extent reasonable
liability mittels éléments bloque conveying localize useless unten ces invalida recursively accessed becomes push
suffixe obtuvo implementations fall down south encore erróneo choice comes entity ermittelt inclure aplicaciones
situation configure stderr unerwartetes compte alineación seconds addresses insert konnten service tipografía bind
optionally infinite erkannt écrit durante accessible passes action direktwert seul prefijo produced enclosing
themselves zugriff prend clase started preceding shorthand aktualisierung espaces initialized components pixel tout
introduzca active signals windows funktion contenir espacios behaviour algorithm feed schlüssels donnée rutas
metadata small accepts fehlende immédiat inglés ever manual opaque genau écran puntero readable article overload
erfolgreich ceci binario exiting decide subscript gescheitert hachage corrupto iteration front computed chemins
especificación adding bitwise processed tâche sufijo token looked describe minimale secrète enlazador enable
attempting applications nachricht colonne izquierda reported says question symbolischen charger mayús filenames
shouldn ouvrir columna glob label lexer geladen tampon respuesta url asked platz dernière secuencia hand looking
direct angewendet elementos significant terminates placed französisch sud blanco executing translated checker einmal
saut disco disabled complicated linked geschlossen sources conflictos manually issue union rechte lancer metadatos
publisher log fun angabe identifiant cifrado client msg mark könnte changement descripción recommends occur enter
warten chinois última fine inheritance ausgegeben exécuter borra canonical ends deleted jedes opérandes módulo
locals gets among sollten contenant ref tabs ask remains anlegen actuellement verdadero past shift update bevor
fanions árabe bytecode stable prominent syntaxfehler pointeur pages aggregate plural beschädigt erroné fue confused
emitted wasn zeitstempel permisos unsupported nodes respectively signaturen elle await defining accessing läuft
sélection servicio providing groups constructs auswahl intervalle propiedad reached logical checked dürfen numérique
simbólicos modifying frames retrieve umbenannt périphérique convenience zeros infinity gespeichert déplacement
confianza codes act functionality dernier seleccionar paths satisfy streams dateiende appliquer problema fee saying
idea weiteren quiere quite requirements latest letzte dépendances miembro settings presumably hashes verb join
scanned selbst toujours caché assumes shape ken konfiguriert jusqu realizar figure substitution big umbenennen
allemand unidad expecting redistributed slicing hinzugefügt marquer signo customize searched seite entier fusionar
desired slot power bildschirm rien stat smaller interpolation formal widerrufen illégal caso inherit pretty
requirement motif renombrar compared collections caught unterdrücken disque copia kinds plain letters zugriffsrechte
activé atención middle older recursive ubuntu chargement instalado fraction replacing represented initialisiert
spécification fuentes supply kwargs mapped manobo construction teclado delimiters publish recipient nigeria accès
reubicante concerns responsible kamerun actions escrito ending hostname perform senufo curseur origen updated
grammar enables west réadressages escribe implied readline restricted wegen terminé relativa lowercase escapes
falscher limites desconoce years transfer linking bekommen convertir desactivar direction effective tells überprüft
avoir trata window expects unlikely chinesisch champs seccional bare generates magic sun précédente método lexicons
questions lots kommandos spécifiée determinar dependencies grammatical arabic linke terminal compatible directives
williams save stash automatiquement generar remote filter stringified län copier donde week evaluates ausgaben carga
nonlocal proposal derecho naming converts chain abbruch maj dado excluding dictionaries nearest bearbeiten succès
siempre ranges depend tested schalter conflicto happened assertion subpattern gerade descripteur copiar elsewhere
implicitly debug leeren supprimé compresión assumed referenced coefficient anfrage mandataire mensajes database baz
entspricht récupérer activado checks column stated sicher initialiser asignar sorted accompany alternative taste
nota pointer secondary verwerfen cas último asking differences edit zusätzliche autoriser routines basically wanted
richtlinie versiones symbolic summary uncompressed résolution actualización assignments maps symbols gesperrt
avertir segundos performed annotated comments eigenschaft audio independent priority modulo submodule attribut ratón
identical iterate extract kraj fourni spanish blank piece builtins east plutôt otra letter documented https
gespanschaft utilisateurs incompatible almost approach forcer direccionamiento efficient reverse hook fehlerhafte
abandon entorno rational translate überprüfen bloqueo reads preferred abgelaufen tri little drawing parallel
prozesse alineamiento developer express embedded einige réponse protocolo obvious design went auflösen proporciona
man unable welches instalar rounded displayed asynchronous übergeben emplacement modelo invoke attempts introduced
gbe processeur vacía restriction lambda typical signieren amont mayor hashable session breaks zeilenvorschub
secondaire autenticación share separately accidentally ausführung dynamiques inicial unary whenever external
regulärer closure interest development welche attente bajo world finite getting verarbeiten chaînes establecido
amount disclaimer grant erkennen avez operador permit major disclaimers nutzen suivantes recurso days onto fewer
änderung hmong cual potentially exclude essentially nécessite codificación browser writable affect automatique
correo speed weak strictly patches revisión overloaded mostly programmer tasten utilisés idiomas lead interpretation
indirectly antwort installé ancho inputs places obtained erste secondes otros reflect compares repeat fehlender
parámetros typed escaped falsch cet actualizaciones datetime loading historical beginnt binaires truncated comparing
consisting hinzu dont especial utility away portions dpkg forme tipos device subs somewhat abgefragt symboliques
encuentra singular hard locate classe comprobación higher scalars engine spalten créé tarjeta aliased meaningless
surrogate neues fermeture marco waiting augmented performs spalte rule hence metaclasses feststelltaste fournie
especificó dotted commonly truth verwendete tableau esperando checkers abc clauses benutzername french borde colon
indented begin deren mots contenidos guard corresponds tied sortieren requête siguiente steps expressed mentioned
art erronée interna entered namespaces thereof enregistrement elimina nesting printing modifiers ressource
reconocida commas failures stating datum válidos grants hold issued protocole procesos password throw subdirectories
indien membre qué ftp inplace miao groupes authentication targets evaluating russisch petit iniciar parenthesized
identity docstrings carte todo customized headers goes oben changements varios appending forward searching rechts
colonnes perfil presentation solely newlines überein racine ignorar arrays course disk erfolg diferente brief
someone kontext spécifiques predeterminada agreement void effectively mögliche alemán designated patents entirely
melden upstream mozilla risk sentence größer tâches píxeles deal translator compiles abbrechen puerto lib hier
exécutable connect seem calculate autorisé esquema fork upgrade statistics verarbeitet était fileobj circumstances
subscription markiert interfaz implies overrides decorated abfragen séquence detalles saved floor calculated
automáticamente contexts consistent compound königreich seront resumen subpatterns usual duplicate verzeichnisses
gérer ensamblador builds checking chosen ignoriere propriété frase home particularly exec gedrückt branches
continuación outputs matter fehlendes facilities overloading callbacks lange búfer discouraged cost suffix ihren mis
legacy hope terminer sus commercial possibility rename denen numérico titles markup ready benutzers donné utilizado
violation moment reports getrennt chinantec min population forbidden direkt fusionner comandos capturing subprocess
conflicts korrekt ensemble cursor charset microsoft src leerer pixels compartido codec delay enclosed verschlüsselt
essayez bloq upper achieve assigning folgende étiquettes foco similarly consists deletion bestimmt reçu meaningful
bases subclassing einstellen petite enlazado across numerical handlers möglicherweise ajout garbage selected stops
ermitteln détails filtro modifies resource easily genug signatures permiten debugged determines carry unerwartete
manière diferentes extend qualified rounds reguläre récupération ejemplo holds indexes indexed gleich distante guión
respect framework chars kennung graphe asume sep unescaped row métadonnées condicional specifically easier
datenstrom produjo combine proprietary obligations indonesien somme equipo comply adjacent minimal unterschiede zone
ignorando permanently divide gemeinsam libre vídeo email translators thought unterschlüssel passer derecha
maintaining bless apparently sélectionné presente filters append discussion zahlen blocs cantidad blah iff heading
regulären específicas lower unpacking begins ersetzen tube debido precisely dot implementing architektur utilizando
simplest discarded weder démocratique absoluta retrieved equality semicolon nummer domaine obsoleta selects repeated
repeatedly jedoch propriétaire configurado grouping precise wildcard definiert todavía exits easy nonzero beachten
quitter ramas cmd stdin controls ersetzt francés hasn spelling seit publique removes curly bring erweiterung arbre
horizontal behaves affected numerically bild génération impresora printf structures storing höhe vraiment larga inc
physical acceptance beschriftung demandé plano revised electronic wide committen intermédiaire agotada recommend
acquired anzeige campos quoting warn derive rand rapport cómo let init security supplémentaire manejar configured
wheel dead würde termine licencia junk dir abstand gestion timer slots overriding bzw variante especificada fallback
levels remainder rechner incapable concatenated filled consequence anhängen méthode insn practice executes preserved
ziffern rechercher tubería ordered substring attached setzt aide puntos wrap managers exited anstelle clés
successful decision soon überschrieben définit sentido blocking usable virtual vollständig différées usuarios val
filesystem termination zurücksetzen apunta omit unrecognized select mazatec basculer reubicado limitations variant
decoded tai boucle máxima updates belongs fully menü dehors terminar meet sublicense impose fonctions coincidencia
facility contributions governed paketes dépendance contener endorsements clearly describing legitimation tant hacia
qualify programming met normale acepta producing mixed stringify behandeln journal esté exported localized
befehlszeile hora applying literally turned nachrichten remplissage sintáctico pie magical editing aufgrund
comportement múltiplo sean burke taint download hôte tema layers early unfortunately dessen forzar buffers
incomplete pad einstellungen inverse problemas wait buffering appended drucker changé común param round dummy
respublika dominio convenient necessarily occurrence allen cameroun accesses sys automatic unterstützung advertencia
bytearray overwritten prerequisites ort sous notas tutorial succeeds declarations dateisystem sens cambiado
declaring displays model poids tienen visible anywhere resolve gruppen révocations palabra differently silently
meanings weil nul ajuste located integral exclusively variablen longue omite relevant meets scoped gerät licence
soportada record fast triggered wieder leur existente programmers anyone exercise gestartet endian hereby developers
executables dateideskriptor opérateur afecta render quiet readonly spécifique efectuar turning saw progress mixe
malgache verificar native minor hour otomí macro incorrecta captured safe exceeded zusammengeführte différences
selecciona deep vars indent stellen registry completion writes souris admiten leaving detailed semantically zustand
boutons creación inserted obtain sensitive stimmt déterminer aquí series constructed limits binäre lorsqu creado
ordering consistency requiring markieren indiquée combinación alive succeed manner séparateur propietario shutdown
identified aller courant plantilla protection insertion disable herunterladen renommer bloques interaction expanded
representations annehmen matériel completa indices backwards finding entsprechend medio near generating controlling
festgelegt environ bibliotecas identify faster stripped benutze classique branch alternatively attach gab será
distinct smallest largest zuletzt terminée flecha helpful storage protect alte façon pulsación compliance welcome
kernel standardmäßig infringement issues licensing sperren marcas behalf conflict translations entsperren précision
raíz numbered transaction person existant certificados care util perls leitung appel basura handy mess bunch indem
progression obsoleto scratch chose clean bedeutet saisie toma foreach lot lassen gestionnaire estos stringification
prerequisite beta reihenfolge menor chunk prefixed minus western congo serán occurring underscores transformed
kalinga vidéo través redefine sum exclusive lokal bibliothèques único restrictive indirect membership entrer cleanup
initialization finished réseau título cleared partial max schema épuisée duplicado primarily behave listing
benutzung trier izquierdo differs complexity dynamically zeigen différents realmente alternate switches weiter
adresses diálogo high enhanced situations vielleicht debian columnas lexically absence auswerten botones columns
ordinal processor gehört configuré importación live inherited safely regel patrones linear concrete unrestricted
passen téléchargement primera unmodified publicly acknowledgements heruntergeladen corriger grupos dedications
maintained benefit aufgerufen ici interested responses average anmeldedaten remplacer distinto blanks late processes
erstellung utilisées definida mandatory confusing redefined kayan moyen pos ignoring track zuerst timezone packed
pid machen puis dinámica tokens flush records überspringen commun guardar delta decoding predicate würden clavier
hoja buffered chunks threading extrahieren droits revocación optimization reach bounds konflikte désactivé
procesador confusion imaginary former ausrichtung première herramientas repetition containers roughly abgeschlossen
ver receives acceptable superset aktiv montrer ambos identifying cycle reuse gesendet résoudre encontrada disallowed
bool eigentümer priorité núcleo presence constraints unerwarteter paire iconos destroyed slightly aborted
überschritten conflits añade retry units padding étendu módulos thousands decimals uppercase konflikt masque avisa
knows emulate splits lancez firmar indexing sole mask endianness enregistrer vertical iterated somewhere lié
resultado paragraphs licensor herein démarrer enviar sharing greatest criteria conflicting russe etiquetas whereas
claim offering défilement simultaneously conveyed reinstated fertig dialogue incluso functional formatters five
derzeit sheng almacenamiento locations organization account kindprozess chiffrement errónea communication domain
zwischenspeicher arrière demasiadas intend numify beide composants almacena interpolated numf conventions dinámico
sprintf turns ditto tansania différent decided projects solution zusammenfassung chiffres seguimiento plan servers
docs stil retirer descartar subdirectory popular bugs existierende opération despl plugin defer specialized
verwendende heure red const filehandles unspecified wahr hexadécimal suficiente turkish factory focus vertikale agta
funciones intercept contributed apple ancash rencontré anterior instantiate env island court automática occurrences
nonnegative generation province spécificateur muy invocation wants papua fanion acceder lookups super period verr
trabajos matrix extracted eligible übereinstimmung morte newly lets performance methode filtre recursos controlled
temporarily alone schéma inválidos formed printable understood lesefehler permet aplica concatenation preceded logic
tage désactive dinámicas presented marks importing vergleichen comunes basis scheme nature kommata frente
backslashes dual opposite possibles bitmap unavailable helps operates liegen propos distinguishing alter effort
zugeordnet renommage norte verify countries additionally wollen complet verificación litigation book regarding tun
stockage mínima drawings protocols approved verweigert boîte petición became etwas partagé formado increment errno
seems sowohl révision descargar verbose task endings aktuell signer doble answer browsers frequently ausgewählt
manque admitido wildcards makefile versionen séparés negativo listen sec dates metadaten spécial ahora wrapping
modulus allocated externen compatibilidad vector var representable priorität suivant podría reader twice vendor
alten faut resolución distance transform symlinks itneg encontraron weekday intermediate deviation ignorés incluir
concept transformation inspect pidgin profil utilizó appropriately bindings contrast schrift locaux ruso
multiplication syntactically skipping totunak correctif marcado avoided arbitrarily states ungarisch vos posibles
involved mathematically binds auffüllung suivis relleno continues keeping denote tastatur couleurs reino overview
dependent superclass felder tailles impresión straightforward reflected incorrectly defekt unité dispersión dump
restart tracing zurückgewiesen actif alternativo alternatives quit channel hauptschlüssel envoyer ctrl aliasing
excludes breaking sonst jeu imposible unit aware prefixes zusammenführen detectado scientific inf num dargestellt
modifié agrega besides referred saltar collect strongly talk icône editar loops closely consumed überprüfung
continuer algunos provision yielded towards zeilennummer otras shallow speaking march price licensee intact zulässig
distributing counts gave ändert clic escritorio interchange infringed ownership gleichzeitig espacement gestor
contribute legibly kleiner principal measures mailing packaging programms résultat relying treats thru probleme
motifs absoluto machines coderef mind regeln rationnelle listado quantify loads putting meldung oblique contenedor
compiling localizing involve verzeichnissen sauvegarde combinar gender dist behaved interpretiert manipular
encapsulation strange basename ausgewertet virgules intenta revision dangerous majority fehlerhafter courante
exportación nonexistent struct unsigned aramäisch compatibilité vista opposed thai weird mongolisch historia
unpacked uncommon modes ganzzahl dossier matriz visit longest prüfe sami estructura echo subcontext indexers
sicherung otomi luego homepage bugtracker cumulative verhalten valider binarios writer memo jan horizontale contador
auditing customization invoking procesar accordingly equals connected bay flottant restaurar keeps descriptions
imply river firmado loss iterating traditional são numéros hilos hint guarantees structural worden introuvable
ejecutando vary cached ability wahrscheinlich êtes quizá lazily inherits responsibility ausdrucks toute dependencia
cycles sizes affects stehen jours primero explained recognize bottom vollständige compteur máscara desirable pick
denotes ausgewählten problèmes personal rightmost significand conjunction listet nommé misma unused likewise
involving durchführen fournit fuerza exc meta bestimmen vides pequeño consecutive universal codecs sperre lister
volumen sorting pieces temporären certificats adicional exchange spirit incorporate versucht média macintosh lax
reasonably signed erreicht subsequently reproduce essential zusätzlicher greffon significa damages explain
funktioniert titre comportamiento human appearance half verarbeitung assembler emisor initially identification
coverage rechnername secundario reliably imagine hack befinden pipeline ventanas associate anyway natural kurumba
démarrage exactamente throws hello pull dusun algorithme empaquetado fairly simpler optimize türkisch signaux
necesario slow deeply suggested kurdisch celui continuar mac unimplemented restore exécution incompatibles
indication intervening handshake prüfung calcul seed silence symlink titel signifie intentar runner lzma zeige
liaison tareas mechanisms repr registering parmi efecto timestamp incremental sockets geholt affecte manejo
fractions draw fullname sichtbar affichée hints supporting deny fensters nigéria informe prevents mathematical
performing city révocation sobreescribir restrict translates comprehension sauf preferencias filling originally
reliable letra enforce surrounding suppressed sitzung hauteur background success entsprechen fenêtres adición
fashion defaulting merely getrennte sinon completo wraps lazy mainly rechten principale independiente convention
hashing explanation numerische compilé newer hit stopping zusätzlich affichage incluye nearly noted interact
ausgewählte thumb exceptional relied scanning anstatt supplémentaires submódulos introduce mutually alignment hinter
verrou fondo specifier suppose combining gültiges autorisée descarga mention specially allowing entferne règle
conectar subclassed expand verändert expiré componentes deemed extending guarantee doppelpunkt signé padre practices
replaces imposed dabei prioridad appends sufficient speak abhängigkeiten montaje referring forbid volume verwendeten
thème reglas expressly contact informed manuell équivalent actualizado intent operate protecting erweitert veces
agree copyleft enclose unterstützter île condición respects chance arrangement bereitgestellt pourrait asignación
incorporated products area sektion fonctionne conversión standards ampersand ensures sprache nulle nunca modern
normalized finds inkompatibel analyse antigua leads suggestions feel remplacement específico blessed careful
quantification auslassen précédent abajo rewrite haven reply prüfsumme enlaza indivisible latin forced erwartete
romani huella smart obviously came beeinflussen quichua separador david manifest backup santiago senoufo bucle
tracker login skipped zeilenumbruch totonaque lado perldiag forcing notably protokoll noyau cabeceras depth obsolete
dbm édition acuerdo blue quotation examine drücken remplir formatos stopwords publication downloading faible
precisión bsd gpl lgpl steht gamme extendido consulting sensing improvements ihrem primario complaints errata html
ihnen enveloppe regla unrelated triple starred reserviert bordure rebound causing funcname kurz extraer customizing
raising acquire normalerweise pointe externo ellipsis emulating collected paketen sujet compartida frozenset
ambiguities elif wobei prises cierre suites exhausted mix vorhandene indéfini mapa soft purely closest höchstens
captura substituted propagated instantiating armenisch rendre hilo separating resolving subtle südöstliches cibles
llamadas precede delimited converting mittleres redéfinition relativo align separators floats hochland exporter
arriba center determining math absolue aplicado reachable forth removal kreolisch inde interpret rationale utilities
portugiesisch inicializar folding carriage vice compilado computers overhead triples lateinisch prendre creando held
algorithms origin lettisch vallée minúsculas reversed multidimensional franklin spanisch éditer palabras fifth
boston responsibilities addressed copyrighted existence insist rare widely limiting activities subsection inline
sale notify receipt warranties accurate manuals matters whatsoever quantity role unaltered passage six june january
archives accord consumer family predecessor waiver portability commons chdir locked zeroes pure superclasses
dereferenced worth caching dependency policy prototypes highly substitutions mixin black ran minute formerly trapped
decrement tie requests unexpectedly underflow vec insensitive punctuation switched insufficient seeking stricter
semaphore truncate mirror initializer figures technique encounters conditionals learn leave parsers walk tail drive
ints timing localhost padded yielding validity inclusive inserting unbound searches inheriting nonempty excess
unusual classname rich lack bypass belong proceeds completed established syntactic receiving preserving technically
subtype sentinel lost informal concise varies randomization offered optimized kwds workaround marker hidden
introduces expr wanting forces respective overall bin kept abstraction lowest prepared introducing behind country
removing retained eventually emit complement backward eggs retrieves calculating stores sell surrender gratis
conspicuously transferring derivatives exclusion coon permits appeared customarily engineering materials reproducing
uncombined licensable entities notwithstanding moreover constitutes theory construed noncommercially processors
media whom templates functioning assumptions relicensing creative august shove globally low loadable manage namely
nouns crucial unclear fed nest quux sees picture american idiom abstracted numeral heard infer inflected perldoc
tasks bother sending sites japanese easiest shut corrections gone fortunately mistake trouble edge chad granum
increasing mixing terminator rebuild alternately renamed tables interval grow prefers switching labels trust indeed
pending counted scheduled popen unset eliminating saves reporting alert greek heuristic clone compact upgrading
shebang dispatch cwd schemes jungshik showing registers setup profiler emits mangled statically suspended callables
apart chained subset clarity repeats leaves rely effects immediate powerful saving conversions finalizer unambiguous
nicely play carefully fault traces preserves console legally interactively extends lacks precedes oct unlimited
distinction initializing successfully decisions ndigits highest lone classmethod preparing styles positions consist
flexible caveats intrinsic computing frozen pretend completeness offsets triggering deleting partially duration
looping preamble mere street hypothetical authorized roots licensees ten explaining prohibited enforcing
redistribution infringe she excluded selling affero contract trademark dealing inform indemnity notifies
contributors textbook commercially deals editor numbering authorship review individually draft owned international
incorporating inclusion managed trade acts promote sake adapt effected freely yours transforming judged offers
merchantability fitness pushes notable worry distinguish scale translating relatively okay layout administrator
installing unlink bootstrap temp seven prematurely head supplying closes badly violated redo exceeds logarithm
cloned slash abort referencing expansion consuming inconsistent puts syscall white closer gamma tarfile locks
scheduler helpers goal gather fancy comprehensive connections moved parses guessed mtime normalize continuous
frequency samples subtract whence unlock doc segments dicts assigns unacceptable destructor iterables spam
efficiency sorts introspection recognised layouts subtraction proposed advanced unequal maintain illustrate reraise
surrounded conversely succeeded proceed simplified stands enforced flavors demand locking constructing deadlock
retain told predictable absent jumps anymore offending job deeper centered altered char answers categories stand
redundant counting detection circular aspects exponentiation instantiated estimated degree candidate affecting
examined achieved interchangeably updating computes detect advantage aggregation guided goals develop safest paper
employer school disclaims james relink fits forming faith contest recompile balance fair initiate alleging survive
liable laws variety regards technical publicity corporation royalty california submitted worldwide informational
practical explains prohibit constantly masks copyrightable adopted retains efforts authorizes arrange believe wiki
european contrary despite team refcount surprising thrown traps critical elsif million incidentally synonymous great
grep problematic slavic considering rarely jargon magically expanding interpolate emails stay him characteristics
feasible spent shot dialects continental taiwan china irregularities master manipulate stubs larry stage resetting
bookkeeping flat happening rapidly commentary descriptive hoping multiply pushing caches pointed broke workarounds
corrupt ugly mro pipes consult trigger inverted secure popped sync serious extraneous terminating variants nobody
interior race anchor forking untie capabilities boundary capital gory editions displaying prepended walking planning
plans keen reusable ruby hybrids subjectively automation artifacts ies bugzilla articles bumped chang compliment aid
july brainstorming clarified querying perlpod stripping click sequential digest pickled resets pop uniformly
denominator bounded seq fetch attributeref rewritten lastly expressing parents assist conventional heavily formally
advises relations totally unhashable solved skips furthermore encapsulated reraised lookahead ambiguity accomplish
illustrates capitalized footnotes wishes collector undocumented indicator abbreviated entering exclamation resumes
disabling tricks detects percent classification carried hooks locally traverse mod imports composed altogether box
fractional cell incremented versa subscripts duplicates combines predefined ancestor instantiation shortcut reduced
inserts economy remind similarity telling appendix compilers successor advantages encourage identifiable opt
accompanies accompanying judgment contradict excuse pertinent refrain unenforceable circumstance integrity
incorporates exercising shares distributes trademarks equivalents substance remedy provisionally incidental death
prohibits maintains miscellaneous concerning secondarily credit freedoms textual discourage substantial disclaiming
reproduced equally edition redistributing whoever possesses peer authoritative arrangements holders suit ensuring
cure authorization tracking irrevocable wherever domains measure treaty intention physically hosts peers supplement
cease activity thinking fixes consideration databases intending permissible classic confuse surprises catches
derives underlined letting observe cookbook exceed folks capability apr quick delivery tedious informative leap
annoying catch coerced finish conforms crash somefile architectures captures overloads expands bigger ought
eliminate vast consume randomness pathnames gracefully maximal pointing repetitions prepending parens prepend trees
stub randomized umask restores hyphens huge diagnostic reduce speeds recently tweak std advance joining coding
registration patched clamp strip subscribe familiar syntaxes targeted ignores contiguous plaintext monday sunday
approximate addr namedtuple validate asterisk subscripted simultaneous truncation unconditionally unaffected invokes
significantly inaccessible retrieving slicings fills implication shorter enforces negation finalization wouldn
continuation
""".split())
